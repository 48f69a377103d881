"""Screening rules that generate alerts from transaction and cardholder data."""
