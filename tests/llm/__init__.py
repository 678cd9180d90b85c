"""Tests for the corpus operators. All texts, pages and chats defined here are synthetic."""
