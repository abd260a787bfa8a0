"""Jobs that transform, merge and inspect report files from earlier runs."""
