"""Models trained on the logs, using Spark ML or plain aggregations."""
