"""Jobs and reports: each public function takes a SparkSession and the folder holding the
order tables, and returns a lazy DataFrame (jobs that store artifacts also write them)."""
