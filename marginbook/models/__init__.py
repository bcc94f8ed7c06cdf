"""Jobs that fit models to the detail table using Spark ML or least squares."""
