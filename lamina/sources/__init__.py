"""Inputs and outputs: delivered files, layer tables and the REST source."""
