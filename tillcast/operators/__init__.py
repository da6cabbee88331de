"""DataFrame -> DataFrame operators: cleaning, quality, reports, features."""
