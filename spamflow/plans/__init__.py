"""End-to-end jobs.  Each takes ``(spark, root)``, reads the named tables under
``root`` and returns a DataFrame; nothing is collected except model-sized scalars."""
