"""The fraud report, its four detection rules, and downstream analyses for investigators."""
