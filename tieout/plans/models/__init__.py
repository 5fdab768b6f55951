"""Models trained on historical filings and reconciliations to flag likely errors early."""
