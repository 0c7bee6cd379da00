FROM dashboard
