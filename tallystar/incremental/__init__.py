"""Jobs that apply change feeds to stored tables instead of rebuilding them."""
