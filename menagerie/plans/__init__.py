"""DataFrame transformations that define every view, mart, report and monitor."""
