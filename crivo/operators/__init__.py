"""DataFrame transformations used in an audit: rules, measures, checks, context and fixes."""
