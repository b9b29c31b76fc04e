"""Models for prediction, forecasting, clustering and effect estimation.

Training is reproducible, uses only order lines up to a cut-off, and saves its model to the lake.
"""
