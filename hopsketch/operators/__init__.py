"""Sketching, propagation, layout and similarity operators over DataFrames."""
