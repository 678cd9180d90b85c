"""Analytics beyond the standard reports: customer behaviour, trends, baskets and estimates."""
