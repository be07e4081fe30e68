"""Machine learning models for trips, demand and absences.

Spark ML fits the parameters shared by all systems. Per-system parameters are stored as table rows,
so model objects do not grow with the number of systems.
"""
