"""A Spark warehouse for JSON documents about creatures, their types and their abilities."""
