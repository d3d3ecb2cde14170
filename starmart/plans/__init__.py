"""Jobs composed from the operators: dimensions, fact, audits, reports and analyses."""
