"""Complete jobs: each reads the input tables from a folder, runs the
operators and publishes its result.  ``ads`` covers parsing, region and app
reports and province counts; ``geo`` the IP-range jobs; ``text`` tokens,
URLs, keys and JSON; ``quality`` the raw-line checks; ``streams`` the
streaming jobs."""
