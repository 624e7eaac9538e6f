"""Column expressions: char(n) keys, type conformance, feed JSON rules, text checks."""
