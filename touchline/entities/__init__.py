"""Business entity definitions: coaches, forms, training completions and emails."""
