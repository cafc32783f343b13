"""Text operators for preparing language-model training data.

Each module holds one operator: functions from DataFrame to DataFrame with
their own parameters, and a thin job over a folder of tables that applies the
operator with production settings.
"""
