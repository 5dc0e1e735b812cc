"""Regression, tree and ensemble models, with diagnostics and hyperparameter tuning.

Decision trees, random forests and gradient boosting come from MLlib. This package adds what MLlib lacks:
single-scan feature selection, pruning, adaptive and regularised boosting, bagged logistic regression, stacking,
and stratified hyperparameter searches that share passes over the data.
"""
