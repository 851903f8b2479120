"""Machine learning alternatives to the persistence forecast and the threshold rules.

Each model has a ``train_...`` job, which saves it in the warehouse and returns its predictions for the
holdout period, and a ``predict_...`` job, which applies the saved model without retraining.
"""
