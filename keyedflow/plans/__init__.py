"""End-to-end jobs.  Each module holds the DataFrame logic of one family of
jobs and, for each job, a function of ``(spark, folder)`` that reads the
topic dumps in ``folder`` and returns the job's result rows."""
