"""Ready jobs over the extracts: one function of (spark, folder) per job, with reference SQL where SQL can state the result."""
