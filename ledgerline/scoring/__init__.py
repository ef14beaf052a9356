"""Fraud scoring learned from chargeback outcomes, and the evaluation of alert rules."""
