"""Built-in rules, extractors and stub models for the plugin interfaces."""
