"""Sources: log lines, log files and inbox messages turned into typed rows."""
