"""Table-agnostic DataFrame operators that handle skew, so no single key overloads a task."""
