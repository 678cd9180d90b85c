"""Standard sales reports and a runner that generates them in a batch."""
