"""The warehouse models, layer by layer, and the jobs that build and publish them."""
