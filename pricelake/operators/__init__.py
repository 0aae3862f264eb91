"""DataFrame transformations shared by the layer jobs, streams and reports."""
