"""Read, cast and validate CSV extracts from the legacy systems."""
