"""Business data marts: turnover metrics, estimates and watch lists."""
