"""Column expressions for JSON values, links, exact arithmetic, timestamps and Markdown."""
