"""Jobs that load raw settings, logs, responses and samples into validated tables."""
