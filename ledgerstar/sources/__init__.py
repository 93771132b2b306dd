"""Readers of the warehouse's inputs: raw extract tables and raw extract lines."""
