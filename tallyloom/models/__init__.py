"""Predictive models built on the warehouse.

Each model is trained on data before a cutoff and scores the data after it, so its output also
serves as an out-of-time holdout evaluation.
"""
