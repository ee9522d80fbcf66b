"""Jobs: complete runs over a tables folder, from stored tables to results."""
