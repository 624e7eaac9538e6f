"""Jobs built from the operators: personnel sync and reports, feed loading and reports."""
