"""The census, car and loan workflows, each step a function of ``(spark, folder)``."""
