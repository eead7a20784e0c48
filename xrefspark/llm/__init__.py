"""Preparation of training text: scans, quality, duplicates, mixing and packing.

Each module holds one operator on DataFrames and the job that applies it to the
tables of a folder. Nothing outside this package imports it.
"""
