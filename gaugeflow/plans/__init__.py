"""Entry points: jobs and queries taking ``(spark, root)``, where ``root`` holds the input tables."""
