from campaign_lift.cli import main

main()
