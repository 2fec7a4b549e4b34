"""GDP by country from fetched web pages: transformations, load jobs, reports and audits."""
