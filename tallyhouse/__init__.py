"""Load a wholesale sales feed into six related tables and report on them, with PySpark."""
