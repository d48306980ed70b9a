"""Unsupervised learning: segmentation, PCA, density-based clustering and nearest neighbours."""
