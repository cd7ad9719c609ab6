-- Pruned current ratings centred and z-scored within each user.
-- @include pruned_ratings
