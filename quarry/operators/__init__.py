"""DataFrame operators over long panels: rebasing, growth, reshaping, ranking."""
