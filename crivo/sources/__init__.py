"""Readers for data dictionaries and table data: Parquet folders, CSV trees and databases."""
