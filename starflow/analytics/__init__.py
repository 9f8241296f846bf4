"""Analytics on listening activity, audiences and sessions."""
