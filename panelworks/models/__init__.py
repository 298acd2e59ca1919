"""Fit, save, explain, prune and refit decision trees and random forests."""
