"""Text-corpus operators for preparing training data, each a DataFrame-to-DataFrame function.

Shared conventions: a null text counts as an empty one unless an operator says otherwise, an
input column that bears the name of an output column is replaced, and all other columns pass
through unchanged.
"""
