"""DataFrame-to-DataFrame stages and the three fact tables built from them."""
