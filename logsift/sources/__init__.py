"""Sources and sinks: stored tables, log directories and report folders."""
