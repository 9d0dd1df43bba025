"""Credit-risk data jobs and analytics on Apache Spark."""
