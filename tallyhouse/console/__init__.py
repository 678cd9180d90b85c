"""Ad hoc SQL over the stored tables, written by users or generated by language models."""
