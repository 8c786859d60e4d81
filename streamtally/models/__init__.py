"""Statistical models fitted to attempts and cooks."""
