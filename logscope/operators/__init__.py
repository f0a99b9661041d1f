"""DataFrame-to-DataFrame operators: ad reports, IP geolocation, frequencies
and rankings, data-quality checks and partition utilities."""
