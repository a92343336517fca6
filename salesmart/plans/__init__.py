"""Jobs over a data folder: each public function takes ``(spark, root)`` and returns a DataFrame."""
