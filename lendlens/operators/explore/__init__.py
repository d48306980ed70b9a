"""Exploratory data analysis reports to run before modelling."""
