"""Store models: baselines, forecasts, segmentation and fault detection.

Order data stays distributed. Only model parameters, whose count is fixed or bounded by the date
range, are held on the driver between passes.
"""
