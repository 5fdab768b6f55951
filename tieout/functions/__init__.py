"""Column expressions. All give the same result with ANSI mode on or off."""
