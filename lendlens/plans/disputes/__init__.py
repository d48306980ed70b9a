"""Jobs for spatial analysis of disputed card payments."""
