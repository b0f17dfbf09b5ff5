"""Jobs for the landing folder, where sites deliver admission CSV files."""
