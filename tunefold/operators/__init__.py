"""DataFrame operators: response handling, extraction, curation, normalisation, accounts, sketches."""
