"""DataFrame operators: conforming, validation, star schema, quality, series, model and reports."""
